"""Machine learning jobs on order history: prediction, segmentation and recommendation."""
