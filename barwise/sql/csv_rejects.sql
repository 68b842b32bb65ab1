WITH {{parsed_csv}}
SELECT file_name, line_no, reason, line FROM csv_judged
WHERE NOT ignored AND reason IS NOT NULL
