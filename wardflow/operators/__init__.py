"""DataFrame-to-DataFrame building blocks: cleaning, marts, reports, quality and care analytics."""
