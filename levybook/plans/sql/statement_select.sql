SELECT file_id, file_name, budget, scope, kind, office, bank_date, selected FROM selection
