-- Each call of the payload log once, with its bodies as JSON objects, its prompt and its reply.
SELECT *,
       CASE WHEN json_type(try_cast(request_body AS JSON)) = 'OBJECT' THEN request_body::JSON END AS request,
       CASE WHEN json_type(try_cast(response_body AS JSON)) = 'OBJECT' THEN response_body::JSON END AS response,
       [m ->> 'content' FOR m IN json_extract(request, '$.messages[*]') IF (m ->> 'role') = 'user'][-1] AS prompt,
       response ->> '$.choices[0].message.content' AS reply
FROM (SELECT DISTINCT * FROM gateway_payloads)
