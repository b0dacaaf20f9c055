SELECT * FROM inspections
WHERE position('reopen' IN coalesce(inspection_type, '')) = 0
  AND position('Non-operational' IN coalesce(inspection_type, '')) = 0
