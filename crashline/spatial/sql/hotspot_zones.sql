WITH RECURSIVE dense AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY cell_y, cell_x) AS cell
    FROM ${occupied_cells}
    QUALIFY crashes > avg(crashes) OVER ()
), touching AS MATERIALIZED (
    SELECT own.cell, near.cell AS other
    FROM dense AS own
    JOIN (SELECT *, unnest([cell_y - 1, cell_y, cell_y + 1]) AS beside_y FROM dense) AS near
        ON near.beside_y = own.cell_y AND abs(near.cell_x - own.cell_x) <= 1
), reached (origin, cell) AS (
    SELECT cell, cell FROM touching GROUP BY cell HAVING min(other) = cell
    UNION
    SELECT origin, other FROM reached JOIN touching USING (cell) WHERE other > origin
)
SELECT cell_y, cell_x, crashes, min(cell_y) OVER whole_zone AS zone_y, arg_min(cell_x, cell) OVER whole_zone AS zone_x,
       count(*) OVER whole_zone AS zone_cells, CAST(sum(crashes) OVER whole_zone AS BIGINT) AS zone_crashes
FROM dense JOIN (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell) AS zones USING (cell)
WINDOW whole_zone AS (PARTITION BY origin)
