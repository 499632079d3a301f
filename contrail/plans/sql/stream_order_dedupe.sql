SELECT DISTINCT * FROM order_feed
