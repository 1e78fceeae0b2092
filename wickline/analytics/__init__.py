"""Reports, audits and indicators over trades, candles and the trade topic."""
