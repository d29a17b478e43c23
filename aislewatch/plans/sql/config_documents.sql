-- Every saved file, with its body as `document` if that is a JSON object.
SELECT file_id, kind, saved_at, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS document
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS parsed FROM config_files)
