SELECT * FROM bronze_hired_employees WHERE process_date = (SELECT max(process_date) FROM bronze_hired_employees)
