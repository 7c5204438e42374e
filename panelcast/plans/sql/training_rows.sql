-- The labelled rows of the training years.
SELECT * FROM $rows WHERE year(trade_date) BETWEEN 2010 AND 2013 AND t1_return IS NOT NULL
