-- Each listed synset with its last label and name, and the stored or next free class id.
SELECT
    e.*,
    coalesce(
        b.breed_id,
        (SELECT coalesce(max(breed_id), 0) FROM breeds)
            + row_number() OVER (PARTITION BY b.breed_id IS NULL ORDER BY first_entry_no)
    ) AS breed_id
FROM (
    SELECT synset, min(entry_no) AS first_entry_no, arg_max(label, entry_no) AS class_label,
        arg_max(breed_name, entry_no) AS breed_name
    FROM ({entries})
    GROUP BY synset
) e
LEFT JOIN breeds b USING (synset)
