SELECT * FROM loaded_assignments
