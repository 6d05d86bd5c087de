SELECT * FROM feed_staged
