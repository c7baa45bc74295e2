SELECT * FROM cleaned_flagged
