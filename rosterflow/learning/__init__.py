"""Models trained on roster data: dropout prediction, condition weights, segmentation and identity matching."""
