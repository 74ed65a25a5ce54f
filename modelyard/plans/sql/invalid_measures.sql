SELECT *, if(contains(dax, '='), 'leading_equals', 'blank') AS problem
FROM dict_measures
WHERE regexp_matches(coalesce(dax, ''), '^[\t-\r\x1c-\x1f\x85\pZ]*(=|$)')
