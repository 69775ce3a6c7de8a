-- Where the history is split makes no difference.
SELECT * FROM silver_cartoes
