-- The order store, with times as UTC wall-clock values.
SELECT * REPLACE (make_timestamp(epoch_us(order_time)) AS order_time)
FROM purchases
