SELECT * FROM $refine_all WHERE data_pregao BETWEEN '2024-06-10' AND '2024-09-20'
