SELECT violation_code,
       coalesce(list_reduce(list_prepend(0::BIGINT, list_transform(string_split(violation_code, ''), lambda ch: ord(ch)::BIGINT - 48)), lambda acc, v: acc * 10 + v), 0) AS code_number
FROM (SELECT DISTINCT violation_code FROM inspections)
