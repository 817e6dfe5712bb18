-- The fields of `line`, counted from 1: as text, as numbers and as integers.
string_split(line, ',') AS texts,
[
    CASE WHEN regexp_full_match(x, {{number_pattern}})
        THEN ltrim(trim(x, E' \t'), '+')::DOUBLE END
    FOR x IN texts
] AS numbers,
[
    CASE WHEN regexp_full_match(x, '[ \t]*[+-]?[0-9]+[ \t]*')
        THEN TRY_CAST(trim(x, E' \t') AS BIGINT) END
    FOR x IN texts
] AS integers
