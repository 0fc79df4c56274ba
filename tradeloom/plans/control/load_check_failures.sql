-- uses: load_checks
WITH texts (check_no, verdict, message) AS (VALUES
    (2, 'latest_not_ready', $$Execution rejected. Last record in ETL_CONTROL_TABLE table $$
                            || $$for SOURCE_SYSTEM_CODE = '%s' must be with STATUS = 'Y'.$$),
    (3, 'several_ready', $$Execution rejected. Only one record must exists in ETL_CONTROL_TABLE table $$
                         || $$with STATUS = 'Y' for SOURCE_SYSTEM_CODE = '%s'.$$),
    (4, 'nothing_landed', $$The provider has landed no rows of system '%s'.$$),
    (5, 'no_unknown_security', $$No security is named 'UNKNOWN'.$$),
    (6, 'no_structured_product', $$No product is named 'Structured Rates'.$$),
    (7, 'no_unknown_product', $$No product has 'UNKNOWN' in its name.$$),
    (8, 'no_unknown_rate', $$There is no rate from 'RSS' to 'RSS' dated 1900-01-01.$$),
    (9, 'no_unknown_salesperson', $$No salesperson is named 'UNKNOWN'.$$)
)
SELECT source_system_code, extract_id, check_no, verdict, error_code,
       replace(message, '%s', regexp_replace(source_system_code, ' +$', '')) AS message
FROM load_checks
JOIN texts USING (check_no)
WHERE NOT passes AND source_system_code IN (SELECT source_system_code FROM etl_control WHERE status = 'Y')
