SELECT name, name.firstname AS firstname, name.lastname AS lastname FROM staff
