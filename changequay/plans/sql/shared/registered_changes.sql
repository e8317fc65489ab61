SELECT * FROM changes WHERE tableName IN (SELECT table_name FROM table_registry)
