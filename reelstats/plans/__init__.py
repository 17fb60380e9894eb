"""Plans: modelling, cleaning, quality checks, reports and refresh jobs."""
