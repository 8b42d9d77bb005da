"""Ready-to-run reports, models, forecasts, dashboards, streams and refresh jobs over a folder of bronze tables."""
