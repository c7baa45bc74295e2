SELECT position AS raw_position,
       coalesce(array_to_string(list_transform(
         regexp_extract_all(regexp_replace(position,
           '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
           '', 'g'), '(\pL+|\PL+)'),
         lambda x: CASE WHEN regexp_matches(x, '^\pL') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''), 'Unknown') AS clean_position,
       count(*) AS employees
FROM employees GROUP BY position
