-- Number of rows of the decoded reply feed, repeats counted.
SELECT count(*) AS n_replies FROM raw_replies
