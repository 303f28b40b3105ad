"""Readers and writers: landed text files, queues, the hit archive and reports."""
