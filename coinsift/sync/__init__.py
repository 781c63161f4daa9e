"""The analytic tables and the batch jobs that load and maintain them."""
