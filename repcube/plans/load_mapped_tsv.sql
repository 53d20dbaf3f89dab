-- The project directory in the miscellaneous-label layout.
SELECT id AS project_id, code AS src, 'en' AS lang, label, 'project' AS type FROM projects
