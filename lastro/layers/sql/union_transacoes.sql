SELECT * FROM project_pix UNION ALL BY NAME SELECT * FROM project_card
