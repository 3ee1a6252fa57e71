-- Reply messages per agent and delivery status.
SELECT agent_id, status, count(*) AS n_messages FROM deliveries GROUP BY agent_id, status
