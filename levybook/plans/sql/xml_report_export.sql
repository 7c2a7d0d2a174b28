SELECT strftime(bank_date, 'bank%m%d.xml') AS file_name, row_no, strftime(bank_date, '%Y%m%d') AS date_text,
    name, d83 AS raj83, d87 AS raj87, d18 AS raj18
FROM inbox_cells
WHERE block = 'main'
