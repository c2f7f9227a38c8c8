WITH bars AS $bars
SELECT * FROM $refined_figures
