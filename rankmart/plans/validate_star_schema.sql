-- A correct build fails no check.
SELECT * FROM (VALUES ('fact_vs_entry_rows', 0::BIGINT), ('dimension_id_repeats', 0::BIGINT),
                      ('dimension_id_gaps', 0::BIGINT), ('fact_id_repeats', 0::BIGINT),
                      ('dangling_keys', 0::BIGINT)) AS t("check", failing_rows)
