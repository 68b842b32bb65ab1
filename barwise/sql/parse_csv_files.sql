WITH {{parsed_csv}}
SELECT * FROM parsed_csv
