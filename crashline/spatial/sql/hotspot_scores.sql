WITH cells AS (
    SELECT *, count(*) OVER () AS n, avg(crashes) OVER () AS m, stddev_pop(crashes) OVER () AS s FROM ${occupied_cells}
), neighbourhoods AS (
    SELECT own.*, count(*) AS w, CAST(sum(near.crashes) AS BIGINT) AS near_crashes
    FROM cells AS own
    JOIN (SELECT *, unnest([cell_y - 1, cell_y, cell_y + 1]) AS beside_y FROM cells) AS near
        ON near.beside_y = own.cell_y AND abs(near.cell_x - own.cell_x) <= 1
    GROUP BY ALL
)
SELECT cell_y, cell_x, crashes, CAST(w AS INTEGER) AS near_cells, near_crashes,
       CASE WHEN s > 0 AND w < n THEN (near_crashes - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS score
FROM neighbourhoods
