"""Plans: the analysis of a rollup, end-to-end runs, and ready-made jobs for the standard run set-ups."""
