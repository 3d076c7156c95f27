-- The stored rows in which all ten bar columns are filled.
SELECT * EXCLUDE (loaded_at) FROM bar_history WHERE COLUMNS(*) IS NOT NULL
