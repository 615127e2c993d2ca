SELECT name.* FROM staff
