"""Class prediction from substance codes with MLlib decision trees."""
