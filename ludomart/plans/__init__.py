"""The bronze, silver and gold layers, and the jobs that build and maintain them."""
