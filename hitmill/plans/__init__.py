"""End-to-end batch jobs that read, transform and write data, then validate the output."""
