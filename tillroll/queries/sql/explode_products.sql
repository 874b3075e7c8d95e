SELECT user_id, order_id, unnest(products) AS product FROM purchases
