from contractflow.cli import main

main()
