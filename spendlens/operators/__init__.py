"""Operators: DataFrame-to-DataFrame steps of attribution, rollup, scoring, actions, backtest and reports."""
