"""End-to-end jobs that apply operators to stored inputs and publish the results."""
