"""DataFrame operators: cleaning, preparation, panel integration, forecasting,
regression, validation and reporting views."""
