SELECT * FROM staged_sales
