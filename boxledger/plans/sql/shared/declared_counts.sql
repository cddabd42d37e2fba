-- The counts in each manifest that are JSON integers.
SELECT shard_id, measure,
    CASE WHEN json_type(document, '$.' || measure) IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(document, '$.' || measure) AS BIGINT) END AS declared
FROM (
    SELECT shard_id, if(json_valid(manifest_json), manifest_json, 'null') AS document,
        unnest(['train_rows', 'test_rows', 'total_rows']) AS measure
    FROM load_manifests
)
