SELECT row_number() OVER (ORDER BY entry_no, clause_no)::INT AS rule_id, entry_no, clause_no, line_code,
    budget, chapter, section, paragraph, article, district, weight AS coef
FROM clauses
