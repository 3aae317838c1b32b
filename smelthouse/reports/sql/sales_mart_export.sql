-- uses: wide_sales
SELECT
    year(order_date)::INT AS order_year, order_number, order_date, sales_amount, quantity, price,
    product_number, product_name, category, subcategory, product_line,
    customer_number, country, gender, marital_status
FROM wide_sales
