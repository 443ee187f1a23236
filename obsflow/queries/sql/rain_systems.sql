WITH RECURSIVE {{readings}},
{{nearby}},
wet AS (
    SELECT city, date, row_number() OVER (ORDER BY date, city) AS node
    FROM readings SEMI JOIN places USING (city) GROUP BY city, date HAVING round(sum(precipitation), 6) >= 10
),
links AS MATERIALIZED (
    SELECT a.node AS source, b.node AS target
    FROM wet a JOIN nearby USING (city) JOIN wet b ON b.city = nearby.other AND b.date = a.date
    UNION ALL
    SELECT a.node, b.node FROM wet a JOIN wet b USING (city) WHERE abs(a.date - b.date) = 1
),
reached(node, member) AS (
    SELECT node, node FROM wet
    UNION
    SELECT node, target FROM reached JOIN links ON source = member
),
systems AS (SELECT node, min(member) AS origin, count(*) AS system_size FROM reached GROUP BY node)
SELECT w.city, w.date, o.date AS system_start, o.city AS system_city, system_size
FROM wet w JOIN systems USING (node) JOIN wet o ON o.node = origin
