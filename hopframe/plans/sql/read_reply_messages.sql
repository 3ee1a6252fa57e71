-- The reply topic with all columns.
SELECT * FROM reply_messages WHERE topic = 'replies'
