SELECT * FROM (
    SELECT entry_no, 0 AS clause_no, unnest([
        CASE WHEN line_code IS NULL THEN 'missing_line'
            WHEN line_code NOT IN (SELECT line_code FROM report_layout) THEN 'unknown_line' END,
        CASE WHEN coalesce(len(clauses), 0) = 0 THEN 'no_clauses' END
    ]) AS problem
    FROM draft_rules
    UNION ALL
    SELECT entry_no, clause_no::INT, unnest(CASE WHEN c IS NULL THEN ['null_clause'] ELSE [
        CASE WHEN c.budget IS NULL OR c.budget NOT IN (0, 1) THEN 'bad_budget' END,
        CASE WHEN c.chapter IS NULL OR NOT regexp_full_match(c.chapter, '[0-9]{4}') THEN 'bad_chapter' END,
        CASE WHEN NOT regexp_full_match(c.section, '[0-9]') THEN 'bad_section' END,
        CASE WHEN NOT regexp_full_match(c.paragraph, '[0-9]{2}') THEN 'bad_paragraph' END,
        CASE WHEN NOT regexp_full_match(c.article, '[0-9]{2}') THEN 'bad_article' END,
        CASE WHEN c.district IS NOT NULL AND c.district NOT IN (SELECT district FROM offices)
            THEN 'unknown_district' END
    ] END)
    FROM (SELECT entry_no, unnest(clauses) AS c, generate_subscripts(clauses, 1) AS clause_no FROM draft_rules)
)
WHERE problem IS NOT NULL
