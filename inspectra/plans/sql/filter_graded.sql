SELECT * FROM inspections WHERE grade IS NOT NULL AND NOT regexp_full_match(grade, '[ \t\n\x0B\f\r]*')
