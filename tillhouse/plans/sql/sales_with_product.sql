SELECT ticket_id, sale_date, amount, quantity, currency, color, color_description, product, title, subtitle,
       category, label
FROM credited_sales
