-- Every element of the hash and mask arrays of the readable list documents.
WITH documents AS (
    SELECT DISTINCT file_id, list_date, if(json_valid(body), body, '{}') AS body
    FROM whitelist_files
), arrays AS (
    SELECT *, unnest(['skrotyPodatnikowCzynnych', 'skrotyPodatnikowZwolnionych', 'maski',
                      'maskiRachunkowWirtualnych', 'maskiRachunkiWirtualne']) AS array_name,
           unnest([1, 2, 3, 4, 5]) AS array_no
    FROM documents
), elements AS (
    SELECT file_id, list_date, array_no,
           json_extract_string(json_extract(body, '$.' || array_name), '$[*]') AS entries
    FROM arrays
)
SELECT file_id, list_date, array_no, generate_subscripts(entries, 1) AS entry_no,
       trim(unnest(entries), E' \t\n\f\r' || chr(11)) AS entry
FROM elements
