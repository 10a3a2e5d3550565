SELECT g.id,
       CAST((g.id - 1) // 32 AS INTEGER) AS grid_row,
       CAST((g.id - 1) % 32 AS INTEGER) AS grid_col,
       CAST(CASE WHEN s.id IS NOT NULL THEN (g.id + g.id // 32) % 4 ELSE 4 END AS INTEGER) AS color_id
FROM range(1, 1025) g(id)
LEFT JOIN ({{attestation_status}}) s ON s.id = g.id AND s.valid /*validity*/
