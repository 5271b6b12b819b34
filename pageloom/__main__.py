from pageloom.cli import main

main()
