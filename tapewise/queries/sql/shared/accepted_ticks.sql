SELECT *, if(isnan(price), NULL, price) AS comparable FROM tick_verdicts WHERE reason IS NULL
