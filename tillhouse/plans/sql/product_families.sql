WITH RECURSIVE listed AS (SELECT DISTINCT product, color FROM catalog),
links AS (SELECT DISTINCT a.product, b.product AS other FROM listed a JOIN listed b USING (color)),
reach AS (
    SELECT product, other FROM links
    UNION SELECT r.product, l.other FROM reach r JOIN links l ON r.other = l.product
),
members AS (SELECT product, min(other) AS family FROM reach GROUP BY product)
SELECT product, family, family_products, family_colors
FROM members JOIN (
    SELECT family, count(DISTINCT product) AS family_products, count(DISTINCT color) AS family_colors
    FROM members JOIN listed USING (product) GROUP BY family
) USING (family)
