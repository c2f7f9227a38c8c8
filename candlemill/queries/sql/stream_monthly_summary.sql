SELECT * FROM $monthly_comparison
