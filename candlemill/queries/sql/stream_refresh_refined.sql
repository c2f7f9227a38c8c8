SELECT * FROM $refine_all
