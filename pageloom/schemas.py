"""The document schema shared by all extractors, and its allowed values.

The schema is declared explicitly and never inferred, so that types do not depend on a run's input pages.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)

EBOOK = "ebook_toc"
CONTENT_TYPES = ("blog_post", EBOOK, "article", "podcast", "report")
MEDIA_TYPES = ("podcast", "video", "image")

LINEAGE_COLUMN = "_pipeline"


def struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def struct_array_type(**fields: DataType) -> ArrayType:
    return ArrayType(struct_type(**fields))


# Content extracted from a single page. Field names and types match the staged JSON format.
PAGE_CONTENT_SCHEMA = struct_type(
    page_metadata=struct_type(
        source_url=STRING,
        title=STRING,
        language=STRING,
        meta_description=STRING,
        publish_date=STRING,
        read_time=STRING,
        content_type=STRING,
        categories=STRING_ARRAY,
        tags=STRING_ARRAY,
    ),
    authors=struct_array_type(
        name=STRING, title=STRING, organization=STRING, bio=STRING
    ),
    content_body=struct_type(
        headline=STRING,
        subheadline=STRING,
        sections=struct_array_type(
            heading=STRING, body_text=STRING, key_points=STRING_ARRAY
        ),
        quotes=struct_array_type(text=STRING, speaker=STRING, speaker_title=STRING),
    ),
    ebook_structure=struct_type(
        ebook_title=STRING,
        chapters=struct_array_type(
            chapter_number=IntegerType(), chapter_title=STRING, sections=STRING_ARRAY
        ),
    ),
    calls_to_action=struct_array_type(
        cta_text=STRING, cta_url=STRING, cta_context=STRING
    ),
    related_content=struct_array_type(
        title=STRING, url=STRING, description=STRING, content_type=STRING
    ),
    embedded_media=struct_array_type(
        media_type=STRING, platform=STRING, title=STRING, embed_url=STRING
    ),
    compliance=struct_type(
        privacy_policy_url=STRING,
        cookie_consent_required=BooleanType(),
        third_party_services=STRING_ARRAY,
    ),
)

DOCUMENT_SCHEMA = StructType(
    [
        *PAGE_CONTENT_SCHEMA,
        StructField(
            LINEAGE_COLUMN,
            struct_type(
                source_key=STRING, extraction_timestamp=STRING, model_endpoint=STRING
            ),
        ),
    ]
)

KEYED_DOCUMENT_SCHEMA = StructType(
    [StructField("source_key", STRING), *DOCUMENT_SCHEMA]
)


def iter_field_paths(
    data_type: DataType, path: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Recursively yield each nested field path, such as ``authors[].name``, with its data type."""
    if path:
        yield path, data_type
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_field_paths(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield from iter_field_paths(data_type.elementType, f"{path}[]")


def prune_schema(data_type: DataType, *paths: str) -> DataType:
    """Prune a schema to the given dotted paths, such as ``authors.name``, to make reads cheaper."""
    if "" in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_schema(data_type.elementType, *paths))
    subpaths: dict[str, list[str]] = {}
    for path in paths:
        name, _, rest = path.partition(".")
        subpaths.setdefault(name, []).append(rest)
    return struct_type(
        **{
            name: prune_schema(data_type[name].dataType, *rest)
            for name, rest in subpaths.items()
        }
    )
