-- Templates connected by chains of one-token differences.
WITH RECURSIVE records AS (
    SELECT DISTINCT * FROM log_records
),
masked AS (
    SELECT *, array_to_string([
        CASE WHEN regexp_matches(token, '[0-9]') THEN '<*>' ELSE token END
        FOR token IN string_split(regexp_extract(message, '^[^\n\r]*'), ' ') IF token <> ''
    ], ' ') AS template
    FROM records
),
templated AS (
    SELECT * FROM masked WHERE template <> ''
),
templates AS (
    SELECT template, string_split(template, ' ') AS tokens, count(*) AS n
    FROM templated
    GROUP BY template
),
places AS (
    SELECT *, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM templates
),
holes AS (
    SELECT template, tokens[:place - 1] || [''] || tokens[place + 1:] AS rest
    FROM places
    WHERE len(tokens) >= 3
),
links AS (
    SELECT DISTINCT a.template AS near, b.template AS far FROM holes a JOIN holes b USING (rest)
),
reached(template, near) AS (
    SELECT template, template FROM templates
    UNION
    SELECT template, far FROM reached JOIN links USING (near)
),
members AS (
    SELECT template, min(near) AS family, count(*) AS family_size FROM reached GROUP BY template
),
shared AS (
    SELECT family, place, if(count(DISTINCT token) = 1, min(token), '<*>') AS common
    FROM members JOIN places USING (template)
    GROUP BY family, place
),
forms AS (
    SELECT family, string_agg(common, ' ' ORDER BY place) AS common_form FROM shared GROUP BY family
)
SELECT template, n, family, family_size, common_form
FROM templates JOIN members USING (template) JOIN forms USING (family)
