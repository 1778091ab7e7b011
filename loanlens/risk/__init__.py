"""Credit-risk analyses: roll rates, vintages, losses, exposures and payment behaviour."""
