-- The usable licence lookups, each once.
SELECT client, user_id, coalesce(json_extract(answer, '$.value[*]'), []) AS licences
FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS answer FROM license_lookups)
WHERE error_text IS NULL AND json_type(answer) = 'OBJECT'
