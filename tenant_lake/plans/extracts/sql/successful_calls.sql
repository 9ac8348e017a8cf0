-- The full call of each batch if it succeeded, else the reduced one if that did.
SELECT client, batch_no, detail_level, json_string(submitted, '$.id') AS scan_id,
       CASE WHEN json_type(try_cast(result_body AS JSON)) = 'OBJECT'
            THEN try_cast(result_body AS JSON) END AS result
FROM (SELECT *, try_cast(submit_body AS JSON) AS submitted FROM scan_calls)
SEMI JOIN scan_batches USING (client, batch_no)
WHERE error_text IS NULL AND scan_id IS NOT NULL AND detail_level IN ('full', 'reduced')
QUALIFY row_number() OVER (PARTITION BY client, batch_no ORDER BY detail_level) = 1
